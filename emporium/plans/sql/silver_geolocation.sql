SELECT * FROM silver_geolocation
