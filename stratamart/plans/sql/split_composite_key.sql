SELECT prd_id, p.prd_key AS raw_key, translate(p.prd_key[:5], '-', '_') AS cat_id,
    p.prd_key[7:] AS prd_key
FROM crm_prd_info p
