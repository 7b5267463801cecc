"""rentlens: regional housing and price statistics on Spark.

Landed open-data extracts (indicator panels, price series, the API request
log and raw JSON documents) become bronze, silver and gold tables that answer,
for every geography at once: is house building rising or falling, does it
move with rent, and does rent follow inflation.
"""
