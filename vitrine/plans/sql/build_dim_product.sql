-- needs: dim_product
SELECT * FROM dim_product
