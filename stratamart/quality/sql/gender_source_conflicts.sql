-- uses: prefer_source
SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender AS chosen_gender,
    concat(cst_gndr, gen) IN ('MaleFemale', 'FemaleMale') AS conflict,
    count(DISTINCT cst_id) AS customers
FROM prefer_source
GROUP BY ALL
