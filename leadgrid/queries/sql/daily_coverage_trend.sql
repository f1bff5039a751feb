-- uses: lead_periods
WITH calendar AS (
    SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of_date FROM sightings
), debuts AS (
    SELECT min(fetched_at)::DATE AS day FROM sightings WHERE place_id IS NOT NULL GROUP BY place_id
)
SELECT
    as_of_date,
    count(place_id) AS total_leads,
    count(phone_clean) AS leads_with_phone,
    count(*) FILTER (has_phone) AS callable_leads,
    count(*) FILTER (priority_tier = 'HIGH') AS high_leads,
    count(DISTINCT area) AS areas_covered,
    (SELECT count(*) FROM debuts WHERE day = as_of_date) AS new_places
FROM calendar LEFT JOIN lead_periods ON from_day <= as_of_date AND as_of_date < replaced_on
GROUP BY as_of_date
