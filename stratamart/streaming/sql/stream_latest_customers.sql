-- uses: ranked_customer_records
SELECT * EXCLUDE (daily, place) FROM ranked_customer_records WHERE place = 1
