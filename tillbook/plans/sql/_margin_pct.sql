sign(sum(profit))
    * ((abs(sum(profit)) * 200000000 + sum(sales) * 10000)::HUGEINT
        // (sum(sales) * 20000)::HUGEINT)
    / 100
