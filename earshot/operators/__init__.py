"""DataFrame-to-DataFrame operators grouped by job: cohort, catalog, charts,
recommender steps, playlists, audits, plus distributed row numbering."""
