-- uses: leads_mart
SELECT
    * REPLACE (phone_clean AS phone),
    row_number() OVER (
        ORDER BY list_position(['HIGH', 'MEDIUM', 'LOW'], priority_tier),
            rating DESC NULLS FIRST, review_count DESC NULLS FIRST, place_id NULLS FIRST
    ) AS call_order
FROM leads_mart
WHERE has_phone
