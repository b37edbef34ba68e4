-- Each response once, with its status and its body as JSON where that is an object.
SELECT *,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'malformed'
            WHEN feed = 'prices' AND 'Error Message' IN json_keys(document) THEN 'api_error'
            WHEN feed = 'prices' AND 'Note' IN json_keys(document) THEN 'rate_limited'
            WHEN feed = 'prices' AND 'Time Series (Daily)' IN json_keys(document) THEN 'ok'
            WHEN feed = 'news' THEN if((document ->> 'status') = 'ok', 'ok', 'api_error')
            WHEN feed = 'econ' THEN if('error' IN json_keys(document), 'api_error', 'ok')
            WHEN feed = 'econ_info' AND 'seriess' NOT IN json_keys(document) THEN 'ok'
            WHEN feed = 'econ_info' AND json_type(document, '$.seriess[0]') = 'OBJECT' THEN 'ok'
            ELSE 'no_data' END AS status
FROM (
    SELECT *, TRY_CAST(body AS JSON) AS parsed,
           CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document
    FROM (SELECT DISTINCT * FROM api_responses)
)
