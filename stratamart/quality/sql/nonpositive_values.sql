SELECT prd_id, prd_key, coalesce(prd_cost, 0) AS fixed_cost FROM crm_prd_info WHERE fixed_cost <= 0
