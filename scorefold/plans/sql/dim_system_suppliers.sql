-- The supplier list as it comes back from CSV, where empty text is null.
SELECT nullif(gp_cd, '') AS gp_cd, nullif(supplier_nm, '') AS supplier_nm, nullif(product_nm, '') AS product_nm,
       live_since, nullif(remark, '') AS remark
FROM system_suppliers
