SELECT score, count(*) AS customers FROM ${churn_prepare} WHERE score >= 840 GROUP BY score
