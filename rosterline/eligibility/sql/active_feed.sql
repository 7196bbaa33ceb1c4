-- The active feeds, with their lists split and their null switches turned on.
SELECT feed_code, file_type, span_policy, include_direct_members_flag, COLUMNS('^eligibility_'),
       string_split(replace(COLUMNS('_(filter|scope|exception|list)$'), ' ', ''), ','),
       coalesce(COLUMNS('^((?:exclude|require)_.*)_flag$'), 'Y') = 'Y' AS "\1"
FROM publication_feed
WHERE active_flag = 'Y'
