with k as (select r.request_id, r.subscription_id, s.agreed_price p, round(s.agreed_price * 0.16, 2) x,
    concat_ws('-', '20260715', s.user_id, s.id, s.tier_id, t.creator_id) code, t.id is not null ok
  from requests r left join subscriptions s on s.id = r.subscription_id left join tiers t on t.id = s.tier_id
  where r.subscription_id is not null)
select request_id, subscription_id, ok accepted, case when not ok then 'unknown_subscription' end reason,
  case when ok then (select max(id) from invoices) + row_number() over (partition by ok order by request_id) end invoice_id,
  case when ok then p end::decimal(10,2) subtotal, case when ok then x end::decimal(10,2) tax,
  case when ok then p + x end::decimal(10,2) total, case when ok then code end transaction_code
from k
