"""Wide dataset definitions and the release job that publishes them."""
