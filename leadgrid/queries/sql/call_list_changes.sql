-- uses: leads_as_of, stream_leads_upsert
SELECT
    place_id,
    CASE WHEN o.place_id IS NULL THEN 'added' WHEN n.place_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.priority_tier AS old_tier,
    n.priority_tier AS new_tier,
    o.phone_clean AS old_phone,
    n.phone_clean AS new_phone
FROM (FROM leads_as_of WHERE has_phone) o FULL JOIN (FROM stream_leads_upsert WHERE has_phone) n USING (place_id)
WHERE old_tier IS DISTINCT FROM new_tier OR old_phone IS DISTINCT FROM new_phone
