-- songplay_id is left out, since facts may be numbered in any order.
WITH plays AS ($valid_plays)
$loose_facts
