-- Every request, once, with its body if that is one JSON object.
SELECT DISTINCT request_id, requested_at,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
FROM score_requests
