SELECT * FROM growth_components
