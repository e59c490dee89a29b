with tc as (select t.id tier_id, t.creator_id, t.price, c.is_nsfw from tiers t join creators c on c.user_id = t.creator_id),
held as (select distinct s.user_id, tc.creator_id from subscriptions s join tc using (tier_id) where lower(rtrim(status)) = 'activa'),
k as (select r.request_id, r.user_id, tc.creator_id, tc.price, h.user_id is not null held,
    case when p.id is null then 'card_not_owned' when u.id is null then 'unknown_user'
      when tc.is_nsfw and u.birth_date > date '2008-07-15' then 'underage' end later
  from requests r left join tc using (tier_id) left join held h on h.user_id = r.user_id and h.creator_id = tc.creator_id
  left join payment_methods p on p.id = r.payment_method_id and p.user_id = r.user_id left join users u on u.id = r.user_id
  where r.subscription_id is null),
d as (select *, case when creator_id is null then 'unknown_tier'
    when held or request_id > min(case when later is null then request_id end) over (partition by user_id, creator_id)
      then 'already_subscribed' else later end reason from k)
select request_id, reason is null accepted, reason,
  case when reason is null then (select max(id) from subscriptions) + row_number() over (partition by reason is null order by request_id) end subscription_id,
  case when reason is null then creator_id end creator_id, case when reason is null then price end agreed_price,
  case when reason is null then price + round(price * 0.16, 2) end::decimal(10,2) invoice_total
from d
