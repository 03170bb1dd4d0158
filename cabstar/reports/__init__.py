"""Business reports on revenue, routes, demand and the fleet."""
