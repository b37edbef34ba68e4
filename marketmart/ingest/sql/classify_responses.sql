-- The status of each response.
SELECT response_id, feed, request_key, batch_id, status FROM judged_responses
