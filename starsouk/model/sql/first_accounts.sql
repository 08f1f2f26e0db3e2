-- The first loaded customer of each id.
SELECT * FROM dim_customer QUALIFY sk_client = min(sk_client) OVER (PARTITION BY id_client)
