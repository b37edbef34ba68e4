-- The feeds and keys whose last response is worth a retry.
SELECT feed, request_key, batch_id, status, count(*) OVER request AS attempts
FROM judged_responses
WINDOW request AS (PARTITION BY feed, request_key)
QUALIFY row_number() OVER (request ORDER BY batch_id DESC, response_id DESC) = 1
    AND status IN ('http_error', 'malformed', 'rate_limited')
