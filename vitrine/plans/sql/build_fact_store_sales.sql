-- needs: fact_store_sales
SELECT * FROM fact_store_sales
