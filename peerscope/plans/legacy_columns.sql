mapping(legacy_name, canonical_name) AS (
    VALUES ('Rndrng_Npi', 'Rndrg_Npi'),
           ('Rndrng_Prvdr_Last_Org_Name', 'Rndrg_Prvdr_Last_Org_Name'),
           ('Rndrng_Prvdr_First_Name', 'Rndrg_Prvdr_First_Name'),
           ('Rndrng_Prvdr_Crdntl', 'Rndrg_Prvdr_Crdntl'),
           ('Rndrng_Prvdr_Crdntls', 'Rndrg_Prvdr_Crdntl'),
           ('Rndrng_Prvdr_Type', 'Rndrg_Prvdr_Type'),
           ('Rndrng_Prvdr_Zip5', 'Rndrg_Prvdr_Zip5'),
           ('Rndrng_Prvdr_State_Abrvtn', 'Rndrg_Prvdr_State_Abrvtn')
)
SELECT DISTINCT c.table_name, c.column_name AS legacy_name, m.canonical_name
FROM warehouse_catalog c JOIN mapping m ON m.legacy_name = c.column_name
