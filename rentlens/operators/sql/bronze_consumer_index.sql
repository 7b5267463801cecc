-- The national headline rate records renamed, repeats kept.
SELECT fetch_id, fetched_at, anyo AS year, fk_periodo AS month, valor AS value
FROM price_records WHERE series = 'CPI-NAT-GEN'
