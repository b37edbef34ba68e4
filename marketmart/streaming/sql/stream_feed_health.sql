-- Responses by status, per feed and five minutes.
SELECT feed, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'http_error') AS http_error,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'api_error') AS api_error,
       count(*) FILTER (status = 'rate_limited') AS rate_limited,
       count(*) FILTER (status = 'no_data') AS no_data
FROM judged_responses GROUP BY ALL
