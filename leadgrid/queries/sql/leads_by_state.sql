-- uses: leads_mart
WITH endings AS (
    SELECT
        *,
        trim(string_split(address, ',')[-2], ' ') AS ending,
        trim(string_split(address, ',')[-1], ' ') = 'India' AND regexp_full_match(ending, '[^0-9]+ [0-9]{6}') AS regular
    FROM leads_mart
)
SELECT
    CASE WHEN regular THEN trim(ending[:-8], ' ') END AS state_name,
    CASE WHEN regular THEN ending[-6:] END AS postcode,
    count(*) AS total_leads,
    count(*) FILTER (has_phone) AS callable_leads,
    count(*) FILTER (priority_tier = 'HIGH') AS high_leads,
    count(*) FILTER (regular AND pincode <> ending[-6:]) AS pincode_conflicts
FROM endings
GROUP BY 1, 2
