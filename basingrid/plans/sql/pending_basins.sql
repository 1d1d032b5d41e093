-- uses: build_plan
SELECT * FROM build_plan
