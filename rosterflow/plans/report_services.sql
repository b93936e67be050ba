SELECT service, countable_load, assigned_load, share_pct, stores, points, clients, people,
       routes, mm_routes, pi_people, br_routes, pr_people, load_per_person, points_per_person
FROM service_weekly WHERE period_order = (SELECT period_order FROM latest)
