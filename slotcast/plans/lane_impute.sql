WITH /*@clean*/ x AS (SELECT 1)
SELECT is_train, "Index", NumberofLanes, has_many_lanes, lane_vehicle_interaction,
       peak_lane_interaction
FROM cleaned
