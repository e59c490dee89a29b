with ranks as (select user_id, creator_id, max(tier_rank) r from subscriptions s join tiers t on t.id = s.tier_id
  where lower(rtrim(status)) = 'activa' group by all)
select p.id post_id, coalesce(r::varchar, 'none') audience, count(distinct x.user_id) reactors
from reactions x join posts p on p.id = x.post_id left join ranks on ranks.user_id = x.user_id and ranks.creator_id = p.creator_id
group by all
