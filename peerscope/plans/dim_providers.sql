SELECT * FROM dim_providers
