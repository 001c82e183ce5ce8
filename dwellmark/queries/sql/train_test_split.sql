-- uses: split_features
SELECT property_code, folder, price, side, fold FROM split_features
