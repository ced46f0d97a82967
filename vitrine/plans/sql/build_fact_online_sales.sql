-- needs: fact_online_sales
SELECT * FROM fact_online_sales
