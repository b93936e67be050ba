SELECT * FROM service_region_capacity
