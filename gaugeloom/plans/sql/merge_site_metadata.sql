-- One record per provider and weather site.
SELECT provider, site, arg_min(site_name, entry_id) AS site_name, arg_min(lat, entry_id) AS lat,
       arg_min(lng, entry_id) AS lng, count(*) AS n_entries,
       coalesce(list_sort(list_distinct(flatten(list(body_names) FILTER (archive = 'surface')))), []) AS watercourses,
       coalesce(list_sort(list_distinct(flatten(list(body_names) FILTER (archive = 'ground')))), []) AS aquifers
FROM weather_sites
GROUP BY provider, site
