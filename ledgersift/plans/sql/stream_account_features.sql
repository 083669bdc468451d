-- The stream ends at the features of a full build.
SELECT * FROM build_account_features
