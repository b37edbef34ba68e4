-- The articles with a title and a url of all good news responses.
WITH items AS (
    SELECT response_id, batch_id, request_key, unnest(list) AS item,
           CAST(generate_subscripts(list, 1) AS INTEGER) AS item_number
    FROM (SELECT *, json_extract(document, '$.articles[*]') AS list FROM judged_responses)
    WHERE feed = 'news' AND status = 'ok'
)
SELECT response_id, item_number, batch_id, request_key AS symbol_searched,
       if(json_exists(item, '$.title'), item ->> 'title', '') AS title,
       if(json_exists(item, '$.description'), item ->> 'description', '') AS description,
       if(json_exists(item, '$.url'), item ->> 'url', '') AS url,
       if(json_exists(item, '$.source.name') OR json_type(item, '$.source') <> 'OBJECT',
          item ->> '$.source.name', '') AS source_name,
       if(json_exists(item, '$.publishedAt'), item ->> 'publishedAt', '') AS published_at
FROM items
WHERE json_type(item) = 'OBJECT' AND title IS NOT NULL AND url IS NOT NULL
