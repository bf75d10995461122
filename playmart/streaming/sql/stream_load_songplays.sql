-- The stream must end up with the facts of a batch load.
$fact_songplays
