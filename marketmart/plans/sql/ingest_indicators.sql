-- The observations with a value and a date of all good, titled series responses.
WITH items AS (
    SELECT response_id, batch_id, request_key, unnest(list) AS item,
           CAST(generate_subscripts(list, 1) AS INTEGER) AS item_number
    FROM (SELECT *, json_extract(document, '$.observations[*]') AS list FROM judged_responses)
    WHERE feed = 'econ' AND status = 'ok'
), titles AS (
    SELECT batch_id, request_key,
           if(json_exists(document, '$.seriess[0].title'), document ->> '$.seriess[0].title',
              request_key) AS series_name
    FROM judged_responses WHERE feed = 'econ_info' AND status = 'ok'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY batch_id, request_key)
)
SELECT response_id, item_number, batch_id, request_key AS series_id,
       if(json_exists(item, '$.date'), item ->> 'date', '') AS series_date,
       item ->> 'value' AS series_value, series_name
FROM items JOIN titles USING (batch_id, request_key)
WHERE series_value <> '.' AND series_date IS NOT NULL
