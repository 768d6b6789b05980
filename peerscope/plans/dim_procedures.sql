SELECT * FROM dim_procedures
