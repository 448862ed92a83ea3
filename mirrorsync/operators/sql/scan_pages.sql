-- Namespace 0 of the listing from the inclusive start title 'M', binary order.
SELECT DISTINCT site, title, page_id, revid, is_redirect
FROM source_pages
WHERE namespace = 0 AND encode(title) >= encode('M')
