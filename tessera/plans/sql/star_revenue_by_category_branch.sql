SELECT m.model_category, b.Branch_ID, b.BranchName,
       CAST(sum(f.Revenue) AS BIGINT) AS revenue, CAST(sum(f.Units_Sold) AS BIGINT) AS units,
       count(*) AS sales
FROM fact f
JOIN d_model m ON m.dim_model_key = f.dim_model_key
JOIN d_branch b ON b.dim_branch_key = f.dim_branch_key
GROUP BY m.model_category, b.Branch_ID, b.BranchName
