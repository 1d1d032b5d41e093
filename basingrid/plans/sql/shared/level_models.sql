-- uses: model_versions
SELECT * FROM model_versions QUALIFY version = max(version) OVER (PARTITION BY level)
