"""Writers for job results: key/value text lines and KML documents."""
