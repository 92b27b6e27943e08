"""Analytics queries on the star schema: engagement, activity, withdrawal and assessment."""
