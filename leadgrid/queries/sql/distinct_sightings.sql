SELECT DISTINCT * FROM sightings
