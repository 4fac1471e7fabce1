-- Number of stored rollup rows answering each logged request, or the not-found error.
SELECT q.request_id,
       count(r.batch) AS records,
       CASE WHEN count(r.batch) = 0 THEN 'Data not found.' END AS error
FROM fetch_requests q
LEFT JOIN rollups r ON r.batch = lower(q.batch)
GROUP BY q.request_id
