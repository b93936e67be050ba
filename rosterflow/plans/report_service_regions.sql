SELECT region, load, share_pct, stores, points, clients, mm_load, pi_load, mm_routes,
       mm_people, pi_people, people, mm_load_per_route, pi_load_per_person, load_per_person,
       points_per_person
FROM service_region_capacity WHERE period_order = (SELECT period_order FROM latest)
