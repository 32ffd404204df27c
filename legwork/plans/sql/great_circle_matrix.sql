SELECT orig AS airport_a, dest AS airport_b, km AS great_circle_km FROM great_circles WHERE orig < dest
