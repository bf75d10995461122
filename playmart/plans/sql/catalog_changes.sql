WITH compared AS (
    SELECT song_id, n.song_id IS NOT NULL AS is_delivered, o.song_id IS NOT NULL AS is_stored,
           concat_ws(',', if(n.title <> o.title, 'title', NULL), if(n.artist_id <> o.artist_id, 'artist_id', NULL),
                     if(n.year IS DISTINCT FROM o.year, 'year', NULL),
                     if(n.duration <> o.duration, 'duration', NULL)) AS differing
    FROM ($dim_songs) n FULL JOIN stored_songs o USING (song_id)
)
SELECT song_id,
       CASE WHEN NOT is_stored THEN 'new' WHEN NOT is_delivered THEN 'absent'
            WHEN differing <> '' THEN 'changed' ELSE 'same' END AS status,
       if(status = 'changed', differing, NULL) AS changed_columns,
       (SELECT count(*) FROM ($complete_records) r WHERE r.song_id = compared.song_id) AS records
FROM compared
