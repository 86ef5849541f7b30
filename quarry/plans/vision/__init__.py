"""Image jobs: pixel tables, label encoding, stratified splits, preprocessing, training and evaluation."""
