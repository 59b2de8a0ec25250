-- The published summary holds exactly the computed one.
SELECT * FROM {{sender_stats}}
