SELECT *
FROM dim_locations
WHERE city || state || country || region IS NULL
