"""The analyses: each is a lazy transform of the ticket table (or of the
update and upload tables) into one result DataFrame."""
