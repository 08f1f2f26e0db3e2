-- The city that each standard name stands for.
SELECT * FROM dim_region
QUALIFY id_region = min(id_region) OVER (PARTITION BY nom_ville_standard)
