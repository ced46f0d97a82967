-- needs: dim_store
SELECT * FROM dim_store
