SELECT * FROM growth_bridge
