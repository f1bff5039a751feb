-- uses: leads_mart
WITH considered AS (
    SELECT
        city,
        area,
        list_transform(string_split(',,,,,' || address, ','), lambda part: trim(part, ' ')) AS segments,
        if(segments[-4] IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension'), segments[-6], segments[-5])
            AS predecessor
    FROM leads_mart
    WHERE area <> ''
), judged AS (
    SELECT
        *,
        predecessor <> area AND EXISTS (FROM considered o WHERE o.city = c.city AND o.area = c.predecessor) AS suspect
    FROM considered c
)
SELECT
    area,
    count(*) AS total_leads,
    count(*) FILTER (suspect) AS suspect_leads,
    count(DISTINCT city) FILTER (suspect) AS suspect_cities,
    suspect_leads / total_leads AS suspect_share
FROM judged
GROUP BY area
HAVING suspect_leads > 0
