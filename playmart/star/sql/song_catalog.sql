SELECT s.*, a.name AS artist_name FROM stored_songs s JOIN stored_artists a USING (artist_id)
