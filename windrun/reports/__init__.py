"""DataFrame transformations that summarize games, seasons and betting markets."""
