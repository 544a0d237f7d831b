SELECT dt, placement, ad_action, count(*) AS views, count(DISTINCT ip) AS visitors
FROM {{app_events}}
JOIN (SELECT placement, unnest(['show', 'click', 'close_click']) AS ad_action
      FROM (SELECT unnest(['homepage_window', 'banner_window', 'finished_window']) AS placement))
    ON event_name = placement || '_' || ad_action
GROUP BY ALL
