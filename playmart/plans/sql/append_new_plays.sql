-- songplay_id is left out, since facts may be numbered in any order.
WITH delivered AS ($valid_plays)
SELECT * FROM ($unseen_facts)
