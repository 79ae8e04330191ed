SELECT "Index", demand,
       CASE WHEN score_leafwise < 0 THEN 0.0 WHEN score_leafwise > 1 THEN 1.0 ELSE score_leafwise END AS p_leafwise,
       CASE WHEN score_depthwise < 0 THEN 0.0 WHEN score_depthwise > 1 THEN 1.0 ELSE score_depthwise END AS p_depthwise,
       CASE WHEN score_symmetric < 0 THEN 0.0 WHEN score_symmetric > 1 THEN 1.0 ELSE score_symmetric END AS p_symmetric
FROM holdout_scores
