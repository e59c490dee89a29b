SELECT count(*) AS creators, count(*) FILTER (WHERE is_nsfw) AS nsfw_creators, count(*) FILTER (WHERE is_nsfw) >= 5 AS ok FROM creators
