"""DataFrame operators of the site-risk and monitoring jobs."""
