-- The complete bars of all good price responses.
SELECT response_id, trade_date, batch_id, request_key AS symbol,
       bar ->> '$."1. open"' AS open_price,
       bar ->> '$."2. high"' AS high_price, bar ->> '$."3. low"' AS low_price,
       bar ->> '$."4. close"' AS close_price, bar ->> '$."5. volume"' AS volume
FROM (
    SELECT response_id, batch_id, request_key,
           unnest(json_keys(document, '$."Time Series (Daily)"')) AS trade_date,
           unnest(json_extract(document, '$."Time Series (Daily)".*')) AS bar
    FROM judged_responses WHERE feed = 'prices' AND status = 'ok'
)
WHERE list_has_all(json_keys(bar), ['1. open', '2. high', '3. low', '4. close', '5. volume'])
