"""Jobs over the sightings history, which has one row for each time a search returned a place."""
